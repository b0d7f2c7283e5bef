"""Reference SQL (DuckDB dialect) for the text jobs (width 80)."""

SORTED_CHUNKS_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
p AS (SELECT unnest(regexp_extract_all(line, '(?s).{1,80}')) AS piece FROM lines WHERE length(line) > 0)
SELECT row_number() OVER (ORDER BY piece) AS rank, piece FROM p"""
