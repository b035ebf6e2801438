WITH filings AS (
    SELECT TRY_CAST(substr(CAST(filing_date AS VARCHAR), 1, 4) AS INTEGER) AS f,
           TRY_CAST(substr(CAST(grant_date AS VARCHAR), 1, 4) AS INTEGER) AS g,
           CASE WHEN len(list_filter(cpc, lambda c: starts_with(c.code, 'B64G'))) > 0 THEN 'Space' ELSE 'Aviation' END AS category
    FROM publications
    WHERE country_code = 'US' AND grant_date > 0 AND len(list_filter(cpc, lambda c: starts_with(c.code, 'B64'))) > 0
),
kept AS (SELECT f, g - f AS lag, category FROM filings WHERE g BETWEEN 1976 AND 2024 AND f >= 1976 AND g >= f),
lags AS (SELECT category, unnest(generate_series(1, max(lag))) AS k FROM kept GROUP BY category),
growth AS (
    SELECT l.category, l.k, count(*) FILTER (r.lag <= l.k) / nullif(count(*) FILTER (r.lag < l.k), 0) AS g
    FROM lags l LEFT JOIN kept r ON r.category = l.category AND r.f <= 2024 - l.k GROUP BY 1, 2
),
granted AS (SELECT f, category, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT r.f AS filing_year, r.category, r.n AS granted,
       CASE WHEN count(*) FILTER (w.k IS NOT NULL AND w.g IS NULL) = 0 THEN r.n * coalesce(product(w.g), 1) END AS expected
FROM granted r LEFT JOIN growth w ON w.category = r.category AND w.k >= 2025 - r.f
GROUP BY r.f, r.category, r.n
