SELECT unnest(['', '-', 'nan', 'NaN', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None']) AS token
