"""Plain DuckDB SQL that states what the corpus queries return, where SQL can, as an independent check of the plans."""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# This form takes ids to be unique and not null.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), windows AS (
    SELECT doc_id, line_no, line || chr(10) || lead(line) OVER down || chr(10) || lead(line, 2) OVER down AS passage
    FROM numbered
    WINDOW down AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest, count(*) AS n_kept
    FROM numbered ANTI JOIN (SELECT doc_id, line_no + unnest([0, 1, 2]) AS line_no FROM later) USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n_kept, 0) AS n_removed
FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN kept USING (doc_id)
"""
