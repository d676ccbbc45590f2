SELECT upd_name, class, days_sup, grace_period FROM @_treatment_attributes@
