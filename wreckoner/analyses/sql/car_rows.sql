SELECT *
FROM crash_units
WHERE veh_body_styl_id IN (
    'PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'SPORT UTILITY VEHICLE', 'VAN',
    'POLICE CAR/TRUCK', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE'
)
