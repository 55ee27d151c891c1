SELECT 'crash_persons' AS source, * FROM (SELECT COLUMNS(*)::TEXT FROM crash_persons)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crash_units', * FROM (SELECT COLUMNS(*)::TEXT FROM crash_units)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crash_charges', * FROM (SELECT COLUMNS(*)::TEXT FROM crash_charges)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crash_damages', * FROM (SELECT COLUMNS(*)::TEXT FROM crash_damages)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crash_restrictions', * FROM (SELECT COLUMNS(*)::TEXT FROM crash_restrictions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'crash_endorsements', * FROM (SELECT COLUMNS(*)::TEXT FROM crash_endorsements)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
