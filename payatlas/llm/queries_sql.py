"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

JACCARD_COMPONENTS_SQL = rf"""
    WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(w[i : i + 2], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(w) - 1, 2))) AS i FROM words)
        WHERE len(w) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY 1, 2),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 90 * (x.n + y.n - common)),
    reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH words AS (SELECT doc_id, {_WORDS} AS w FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS w FROM benchmark),
    windows AS (
        SELECT item, least(len(w), 10) AS size, array_to_string(w[i : i + 9], ' ') AS passage
        FROM (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS i FROM items)
        WHERE len(w) > 0),
    passages AS (
        SELECT doc_id, i, size, array_to_string(w[i : i + size - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM words),
            (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item, unnest(range(i, i + size)) AS word
        FROM passages JOIN windows USING (size, passage))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

NEAREST_EMBEDDINGS_SQL = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 5"""
