-- levenshtein counts bytes here, so each pair's wider characters are first mapped to single bytes.
WITH
    wordings AS (
        SELECT
            upper(regexp_replace(trim(charge, ' '), ' +', ' ', 'g')) AS wording,
            count(*) AS n_rows
        FROM crash_charges
        WHERE wording <> ''
        GROUP BY wording
    ),
    standard AS (
        SELECT * FROM wordings QUALIFY n_rows >= 5 AND n_rows * 1000 >= sum(n_rows) OVER ()
    ),
    pairs AS (
        SELECT
            w.wording,
            s.wording AS standard_wording,
            s.n_rows AS standard_rows,
            list_distinct(regexp_extract_all(w.wording || s.wording, '[^\x00-\x7f]')) AS wide,
            coalesce(array_to_string(wide, ''), '') AS wide_text,
            array_to_string([chr(code::INT) FOR code IN range(97, 123)], '') AS narrow_text
        FROM wordings w JOIN standard s ON abs(length(w.wording) - length(s.wording)) <= 2
    ),
    nearest AS (
        SELECT
            wording,
            standard_wording,
            levenshtein(
                translate(wording, wide_text, narrow_text),
                translate(standard_wording, wide_text, narrow_text)
            )::INT AS distance
        FROM pairs
        WHERE distance <= 2
        QUALIFY 1 = row_number() OVER (
            PARTITION BY wording ORDER BY distance, standard_rows DESC, standard_wording
        )
    )
SELECT * FROM wordings LEFT JOIN nearest USING (wording)
