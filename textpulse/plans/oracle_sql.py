"""Shared building blocks of the DuckDB reference queries.

Each named query that has an exact answer keeps a DuckDB SQL statement beside its
code (``<NAME>_SQL``). The statements run over views named after the input tables
and restate the definitions independently of the Spark plans; the test suite
compares both. These helpers produce the common parts: the de-duplicated posts, the
cleaned tokens, Soundex codes and sliding windows.
"""

from __future__ import annotations


def soundex_sql(term: str) -> str:
    """DuckDB expression for the Soundex code of ``term`` with non-letters deleted."""
    u = f"upper(regexp_replace({term}, '[^A-Za-z]', '', 'g'))"
    body = f"regexp_replace(substr({u}, 2), '[HW]', '', 'g')"
    digits = f"translate(substr({u}, 1, 1) || {body}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202')"
    for d in "123456":
        digits = f"regexp_replace({digits}, '{d}+', '{d}', 'g')"
    code = f"rpad(substr({u}, 1, 1) || replace(substr({digits}, 2), '0', ''), 4, '0')"
    return f"(CASE WHEN {u} = '' THEN '' ELSE {code} END)"


def space_split_sql(text: str) -> str:
    """DuckDB list of the single-space tokens of ``text`` (trailing empties dropped)."""
    return (
        f"(CASE WHEN rtrim({text}, ' ') = '' AND {text} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ' '), ' ') END)"
    )


def coded_labels_sql(counts: str, group: list[str]) -> str:
    """CTEs ``coded`` and ``labelled``: per group and Soundex code, n, n_spellings and the
    most used spelling as label (ties by tag)."""
    keys = ", ".join([*group, "code"])
    return f"""coded AS (SELECT *, {soundex_sql('tag')} AS code FROM ({counts})),
labelled AS (
  SELECT {keys}, sum(n) AS n, count(*) AS n_spellings, first(tag ORDER BY n DESC, tag) AS label
  FROM coded GROUP BY {keys}
)"""


ASCII_CLEAN = "replace(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g'), chr(10), ' ')"
LETTERS_CLEAN = (
    "lower(regexp_replace(regexp_replace(text, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g'), "
    "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"
)

POSTS = """posts AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_ts) = 1
)"""

EN_TAGS = (
    POSTS
    + f""",
en AS (
  SELECT post_id, ts, user_id, user_lang, {ASCII_CLEAN} AS clean_text
  FROM posts WHERE user_lang = 'en'
),
toks AS (SELECT post_id, ts, user_id, {space_split_sql('clean_text')} AS tk FROM en),
tokens AS (
  SELECT post_id, ts, user_id, unnest(generate_series(0, len(tk) - 1)) AS pos, unnest(tk) AS token
  FROM toks
),
tags AS (
  SELECT post_id, ts, user_id, pos, token AS tag FROM tokens
  WHERE starts_with(token, '#') AND length(token) > 3
)"""
)

SLIDING = (
    EN_TAGS
    + """,
sliding AS (
  SELECT make_timestamp((epoch_us(ts) // 10000000 + i) * 10000000) AS window_start,
         make_timestamp((epoch_us(ts) // 10000000 + i) * 10000000 + 600000000) AS window_end,
         tag, count(*) AS n
  FROM tags CROSS JOIN range(-59, 1) r(i)
  GROUP BY ALL
)"""
)

TOP_TAGS = (
    EN_TAGS
    + """,
tag_counts AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
top_tags AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
  FROM tag_counts ORDER BY n DESC, tag LIMIT 10
)"""
)

WINDOW_TOP = (
    SLIDING
    + f""",
totals AS (
  SELECT window_start, window_end, count(*) AS topics, sum(n) AS occurrences
  FROM sliding GROUP BY ALL
),
wtop AS (
  SELECT window_start, window_end, tag, n,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM sliding QUALIFY rank <= 10
),
wmerged AS (
  SELECT window_start, window_end, {soundex_sql('tag')} AS code, sum(n) AS n,
         string_agg(tag, '/' ORDER BY rank DESC) AS label
  FROM wtop GROUP BY window_start, window_end, code
),
wranked AS (
  SELECT m.window_start, m.window_end, t.topics,
         CAST(row_number() OVER (PARTITION BY m.window_start ORDER BY m.n DESC, m.label) AS INTEGER) AS rank,
         m.label, m.n
  FROM wmerged m JOIN totals t USING (window_start, window_end)
)"""
)
