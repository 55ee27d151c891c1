SELECT *
FROM crash_persons
WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND drvr_lic_cls_id NOT IN ('UNLICENSED', 'UNKNOWN')
