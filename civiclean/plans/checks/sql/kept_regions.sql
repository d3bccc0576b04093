SELECT row_key FROM ${region_outcomes} WHERE outcome = 'kept'
