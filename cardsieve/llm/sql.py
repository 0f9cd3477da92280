"""Reference SQL for the corpus queries that can be expressed in DuckDB over the same tables."""

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, first(doc_id) OVER by_merit AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size,
           row_number() OVER by_merit = 1 AS kept, sha256(bare) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS whole,
                 regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
          FROM documents)
    WINDOW by_merit AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)"""

URL_VERDICTS = r"""
    WITH rules(site, prefix, verdict) AS (VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               nullif(regexp_extract('.' || host,
                   '\.((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)'
                   || '\.example\.(com|net|org))$', 1), '') AS listed
        FROM pages)
    SELECT page_id, host, path, site || prefix AS rule,
           coalesce(verdict, if(listed IS NULL, 'allow', 'block')) AS verdict,
           if(site IS NULL, listed, NULL) AS domain
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1"""
