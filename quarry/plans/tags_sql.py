"""Hashtag results stated in portable SQL (DuckDB dialect) over a ``post_messages`` view.

Only the JSON topic has a SQL statement: the archive's Python-literal ``entities`` has no SQL
parser, so its jobs are tested against a plain-Python restatement instead.
"""

HASHTAGS_FROM_JSON_SQL = """
WITH posts AS (
  SELECT topic_partition, msg_offset, CAST(json_extract(payload, '$.id') AS BIGINT) AS post_id,
         json_extract(payload, '$.entities.hashtags') AS h
  FROM post_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')),
idx AS (SELECT *, unnest(CASE WHEN json_type(h) = 'ARRAY' AND json_array_length(h) > 0
                              THEN range(CAST(json_array_length(h) AS BIGINT)) ELSE [] END) AS i FROM posts)
SELECT topic_partition, msg_offset, post_id, CAST(i AS INTEGER) AS tag_pos,
       json_extract_string(h, '$[' || i || '].text') AS tag
FROM idx WHERE json_type(h, '$[' || i || '].text') = 'VARCHAR'
"""
