SELECT unnest([19233, 19343, 19344, 19345, 19346])::BIGINT AS productcode
