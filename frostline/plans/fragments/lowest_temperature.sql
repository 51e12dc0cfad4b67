if(bool_or(isnan(temperature)), 'NaN'::DOUBLE, min(temperature))
