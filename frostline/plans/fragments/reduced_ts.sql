-- The first `ts` of the window `in_order` plus one for each later row, wrapping around in 64 bits.
((first_value(ts::HUGEINT) OVER in_order + count(*) OVER in_order - 1 + 9223372036854775808)
    % 18446744073709551616 - 9223372036854775808)::BIGINT
