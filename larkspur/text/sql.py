"""DuckDB reference queries that the tests use to verify the output of the text jobs."""

from larkspur.text.cleaning import STOP_WORDS

LEMMAS = rf"""messages AS (
    SELECT *, flatten([
            regexp_extract_all(piece, '[\pL\pN]+')
            FOR piece IN regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\v\f\r]+')
            IF NOT starts_with(piece, '@') AND NOT starts_with(piece, 'http')
        ]) AS tokens,
        [token FOR token IN tokens IF length(token) >= 3 AND token NOT IN {STOP_WORDS}] AS content
    FROM tweets
), words AS (
    SELECT row_id, len(content) AS n, generate_subscripts(content, 1) AS place, unnest(content) AS word FROM messages
), lemmas AS (
    SELECT *, if(word LIKE '%s' AND word[:-2] IN (SELECT word FROM words), word[:-2], word) AS lemma FROM words
), vocabulary AS (
    SELECT lemma, row_number() OVER (ORDER BY count(*) DESC, lemma) AS word_id FROM lemmas GROUP BY lemma
)"""

TWEET_CLEAN_TEXT = f"""
WITH {LEMMAS}
SELECT row_id, coalesce(array_to_string(tokens, ' '), '') AS sentence_dl,
    coalesce(array_to_string(content, ' '), '') AS sentence_bow, coalesce(sentence, '') AS sentence_bow_lem,
    len(tokens)::INT AS n_tokens, len(content)::INT AS n_content
FROM messages
LEFT JOIN (SELECT row_id, string_agg(lemma, ' ' ORDER BY place) AS sentence FROM lemmas GROUP BY row_id) USING (row_id)
"""

TWEET_CORPUS_PREPARE = f"""
SELECT row_id, airline_sentiment, sentence_dl, sentence_bow, sentence_bow_lem
FROM tweets JOIN ({TWEET_CLEAN_TEXT}) USING (row_id)
WHERE airline_sentiment_confidence = 1 AND airline_sentiment IN ('negative', 'positive')
QUALIFY row_number() OVER (PARTITION BY airline_sentiment ORDER BY row_id) <= 1500
"""

TWEET_TFIDF = f"""
WITH {LEMMAS}, counts AS (
    SELECT row_id, lemma AS term, count(*) AS term_count, count(*) OVER (PARTITION BY lemma) AS doc_freq,
        (SELECT count(*) FROM tweets) AS n_documents
    FROM lemmas GROUP BY row_id, lemma
), weighted AS (
    SELECT *, term_count * (ln((1 + n_documents) / (1 + doc_freq)) + 1) AS raw
    FROM counts WHERE doc_freq <= 0.95 * n_documents
)
SELECT row_id, term, term_count, doc_freq, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight FROM weighted
"""

TWEET_TOKEN_SEQUENCES = f"""
WITH {LEMMAS}, sequences AS (
    SELECT row_id, list(word_id ORDER BY place) AS ids
    FROM lemmas JOIN vocabulary USING (lemma) WHERE place > n - 24 GROUP BY row_id
)
SELECT row_id, len(content)::INT AS n_lemmas, list_resize(coalesce(ids, []), 24, 0) AS token_ids
FROM messages LEFT JOIN sequences USING (row_id)
"""
