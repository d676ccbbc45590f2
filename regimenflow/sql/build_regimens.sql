SELECT * FROM @filter_short_regimens@
