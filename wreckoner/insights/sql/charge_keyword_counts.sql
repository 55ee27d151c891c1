WITH
    keywords(keyword) AS (
        SELECT unnest(['SPEED', 'INTOX', 'ALCOHOL', 'INSURANCE', 'LICENSE', 'SCENE', 'GIVE WAY'])
    ),
    matched AS (
        SELECT keyword, c.* FROM crash_charges c JOIN keywords ON contains(upper(charge), keyword)
        UNION ALL
        SELECT 'OTHER', c.* FROM crash_charges c
        ANTI JOIN keywords ON contains(upper(charge), keyword)
    )
SELECT
    keyword,
    count(matched.keyword) AS n_rows,
    count(DISTINCT crash_id) AS n_crashes,
    count(DISTINCT upper(charge)) AS n_wordings
FROM (SELECT * FROM keywords UNION ALL SELECT 'OTHER') LEFT JOIN matched USING (keyword)
GROUP BY keyword
