"""Reference SQL (DuckDB dialect) for the crawl jobs; reachability is a recursive CTE."""

_PAGES = """
latest AS (SELECT path, arg_max(status, fetch_id) AS status, arg_max(body, fetch_id) AS body
           FROM crawl_responses GROUP BY path),
vj AS (SELECT path, status, CASE WHEN json_valid(body) THEN body END AS jbody FROM latest),
pj AS (SELECT path, status, CASE WHEN json_type(jbody) = 'OBJECT' THEN jbody END AS body,
              coalesce(json_type(jbody) = 'OBJECT', false) AS parsed FROM vj),
pages AS (
  SELECT path, status, parsed,
         CASE WHEN parsed THEN json_extract_string(body, '$.message') END AS message,
         CASE WHEN parsed AND json_type(body, '$.successors') = 'ARRAY'
              THEN list_transform(list_filter(CAST(json_extract(body, '$.successors') AS VARCHAR[]),
                                              lambda x: x IS NOT NULL AND x <> ''), lambda x: '/' || x)
              ELSE CAST([] AS VARCHAR[]) END AS links
  FROM pj)"""

CRAWL_LINK_PARSE_SQL = "WITH" + _PAGES + """
SELECT path, parsed, message, links FROM pages WHERE status = 200"""

CRAWL_REACHABILITY_SQL = "WITH RECURSIVE" + _PAGES + """,
edges AS (SELECT DISTINCT path AS src, unnest(links) AS dst FROM pages WHERE status = 200 AND parsed),
walk(node) AS (SELECT '/' UNION SELECT e.dst FROM walk JOIN edges e ON e.src = walk.node)
SELECT DISTINCT p.message FROM pages p JOIN walk ON walk.node = p.path
WHERE p.status = 200 AND p.parsed AND p.message IS NOT NULL"""

DEAD_LINKS_SQL = "WITH" + _PAGES + """,
links AS (SELECT DISTINCT path AS src, unnest(links) AS dst FROM pages WHERE status = 200 AND parsed)
SELECT l.dst AS path, (SELECT status FROM pages p WHERE p.path = l.dst) AS status, count(*) AS pages
FROM links l WHERE l.dst NOT IN (SELECT path FROM pages WHERE status = 200 AND parsed)
GROUP BY l.dst"""
