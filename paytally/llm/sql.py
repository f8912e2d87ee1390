"""Reference DuckDB SQL for the queries with a single exact result. Not optimised for scale."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^{_SEPARATORS}]+') AS w, least(len(w), 10) AS n
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(w) - n + 2)) AS t(i) WHERE len(w) > 0
), runs AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^{_SEPARATORS}]+|[{_SEPARATORS}]+') AS parts
        FROM documents
    )
), words AS (
    SELECT *, row_number() OVER onward AS number, list(word) OVER onward AS next_words
    FROM (
        SELECT *, (sum(length(word)) OVER (PARTITION BY doc_id ORDER BY place))::BIGINT AS reach
        FROM runs
    )
    WHERE regexp_matches(word, '[^{_SEPARATORS}]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(number, number + n)) AS number
    FROM (
        SELECT doc_id, number, n, array_to_string(next_words[1:n], ' ') AS phrase
        FROM words, (SELECT DISTINCT n FROM windows)
    ) JOIN windows USING (n, phrase)
), stretches AS (
    SELECT doc_id, count(*) AS size, min(reach - length(word)) AS low, max(reach) AS high
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS stretch
        FROM words SEMI JOIN hits USING (doc_id, number)
    ) GROUP BY doc_id, stretch
), found AS (
    SELECT doc_id,
        (SELECT count(*) FROM words w WHERE w.doc_id = d.doc_id) AS n_words,
        (SELECT coalesce(sum(size), 0)::BIGINT FROM stretches s WHERE s.doc_id = d.doc_id) AS n_hit,
        coalesce((SELECT list_sort(list_distinct(list(item_id))) FROM hits h
                  WHERE h.doc_id = d.doc_id), []) AS item_ids,
        coalesce((SELECT list({{'start': low, 'end': high}} ORDER BY low) FROM stretches s
                  WHERE s.doc_id = d.doc_id), []) AS spans
    FROM documents d
)
SELECT doc_id, n_words, n_hit, len(item_ids) AS n_items,
       sha256(coalesce(array_to_string(list_sort(item_ids::VARCHAR[]), ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated, item_ids, spans
FROM found
"""

NEAREST_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, coalesce(list_sort(list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0]
    )), []) AS shingles, len(shingles) AS size
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents)
), postings AS (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, size AS n_shingles, component_id,
       if(size = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

CHAT_PERSPECTIVES = r"""
WITH spoken AS (
    SELECT conv_id, turn, coalesce(nullif(role, ''), 'unknown') AS speaker,
           replace(coalesce(text, ''), '<|', '< |') AS content
    FROM conversations
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, speaker, content) AS place,
           (count(*) OVER (PARTITION BY conv_id) + 511) // 512 AS n_parts
    FROM spoken
), messages AS (
    SELECT t.*, perspective, (place + 511) // 512 AS part, speaker = perspective AS train,
           if(train, 'assistant', if(speaker = 'system', speaker, 'user')) AS role,
           if(role = 'user', regexp_replace(speaker, '[^\pL\pM\pN_.-]', '_', 'g'), NULL) AS name,
           '<|im_start|>' || concat_ws(' name=', role, name) || chr(10) AS header,
           header || content || '<|im_end|>' || chr(10) AS rendered
    FROM turns t
    JOIN (SELECT DISTINCT conv_id, speaker AS perspective FROM turns WHERE speaker <> 'system') p
      ON t.conv_id IS NOT DISTINCT FROM p.conv_id
), placed AS (
    SELECT *, (sum(length(rendered)) OVER (PARTITION BY conv_id, perspective, part ORDER BY place))
               ::BIGINT AS reach
    FROM messages
)
SELECT conv_id, perspective, part, n_parts, string_agg(rendered, '' ORDER BY place) AS text,
       coalesce(list({'start': reach - length(rendered) + length(header), 'end': reach - 1}
                     ORDER BY place) FILTER (train), []) AS loss_spans,
       list(struct_pack(role, name, content, train) ORDER BY place) AS messages
FROM placed GROUP BY conv_id, perspective, part, n_parts
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, total, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, string_split(text, chr(10)) AS parts,
                   count(*) OVER (PARTITION BY source) AS total
            FROM documents
        )
    )
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages,
           content <> '' AND pages >= 3 AND pages / total > 0.01 AS common
    FROM lines
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '') AS rest,
           count(*) FILTER (common) AS removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars,
       coalesce(removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
