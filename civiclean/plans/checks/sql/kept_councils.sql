SELECT row_key FROM ${council_outcomes} WHERE outcome = 'kept'
