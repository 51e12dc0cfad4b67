-- The three fields of `line` as a struct; a number that cannot be read is null.
list_transform(
    [list_transform(
        string_split(line, ','),
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    )],
    lambda fields: {
        'sensor_id': fields[1],
        'ts': list_transform([fields[2]], lambda digits: ${long_value})[1],
        'temperature': list_transform([fields[3]], lambda digits: ${double_value})[1]
    }
)[1]
