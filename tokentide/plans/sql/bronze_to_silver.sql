SELECT * EXCLUDE (invalid_enums, missing_fields, fate) FROM ${checked_bronze} WHERE fate = 'kept'
