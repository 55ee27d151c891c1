SELECT *
FROM ({{units_with_state_and_color_places}})
WHERE state_position <= 25 AND color_position <= 10
