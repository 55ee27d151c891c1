SELECT DISTINCT crash_id FROM crash_damages
