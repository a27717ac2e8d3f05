"""Index-free reference implementations of the exact corpus queries, in DuckDB SQL."""

_WORDS = r"""
    texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
    split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
"""

REPEATED_BYTE_REMOVAL = """
    WITH texts AS (
        SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS size
        FROM documents
    ),
    strings AS (
        SELECT doc_id, unnest(range(size - 199)) AS start,
            unnest([md5_number(digits[2 * i + 1 : 2 * i + 400]) FOR i IN range(size - 199)])
                AS string
        FROM texts
    ),
    repeated AS (SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY string) > 1),
    bytes AS (
        SELECT doc_id, unnest(range(size)) AS place,
            unnest(regexp_extract_all(digits, '..')) AS byte
        FROM texts
    ),
    judged AS (
        SELECT b.*, coalesce(b.place < r.start + 200, false) AS gone
        FROM bytes b ASOF LEFT JOIN repeated r ON b.doc_id = r.doc_id AND b.place >= r.start
    ),
    marked AS (
        SELECT *,
            gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
        FROM judged
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
        count(*) FILTER (opens) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
            AS kept_sha256
    FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

SEEN_PASSAGE_REMOVAL = f"""
    WITH {_WORDS},
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest([
                md5_number(array_to_string(words[i + 1 : i + 50], ' '))
                FOR i IN range(len(words) - 49)
            ]) AS passage
        FROM split
    ),
    seen AS (
        SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen
        FROM places
    ),
    judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM seen
    )
    SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
    WITH {_WORDS},
    sequences AS (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
            unnest([words[i + 1 : i + 5] FOR i IN range(len(words) - 4)]) AS sequence
        FROM split
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
        FROM (FROM sequences QUALIFY count(*) OVER (PARTITION BY doc_id, sequence) > 1),
            range(5) steps(step)
        GROUP BY doc_id
    ),
    lines AS (
        SELECT *, lower(regexp_replace(line, '\PL', '', 'g')) AS letters,
            len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size
        FROM (
            SELECT doc_id, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line
            FROM texts
        )
    ),
    copied AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM lines WHERE size > 0 GROUP BY doc_id
    ),
    boilerplate AS (
        SELECT doc_id, sum(size)::BIGINT AS removed_words, count(*) AS removed_lines
        FROM (
            FROM lines WHERE letters <> ''
            QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, letters)
                > greatest(4, least(
                    0.005 * count(DISTINCT digest) OVER (PARTITION BY source),
                    if(avg(size) OVER (PARTITION BY source, letters) >= 5, 9, 100)
                ))
        )
        GROUP BY doc_id
    ),
    counts AS (
        SELECT doc_id, len(words) AS n_words,
            length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
            coalesce(removed_words, 0) AS n_removed_words,
            coalesce(removed_lines, 0) AS n_removed_lines
        FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN copied USING (doc_id)
            LEFT JOIN boilerplate USING (doc_id)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        NOT base_failed AND n_words - n_removed_words >= greatest(10, n_words / 4) AS kept,
        n_removed_words, n_removed_lines
    FROM counts
"""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))
        ]) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.size + b.size - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM sizes
        UNION
        SELECT doc_id, other FROM reached JOIN links ON target = one
    )
    SELECT doc_id, size AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, size
"""
