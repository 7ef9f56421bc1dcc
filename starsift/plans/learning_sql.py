"""DuckDB reference SQL for the learned lexicon. The other models are tested on quality metrics instead."""

from starsift.plans.shared_sql import tokens

LEARN_LEXICON = rf"""
    WITH sentences AS (
        SELECT stars, {tokens("part")} AS words
        FROM (SELECT stars, unnest(regexp_split_to_array(review, '[.!?\n]')) AS part
              FROM reviews WHERE stars BETWEEN 1 AND 5)),
    learned AS (
        SELECT word, count(*) AS occurrences,
            sum((stars::DOUBLE - 3) / 2 * CASE WHEN previous IN ('not', 'no', 'never') THEN -1 ELSE 1 END)
                / (occurrences + 10) AS weight
        FROM (SELECT stars, unnest(words) AS word, unnest(list_prepend('', words)) AS previous FROM sentences)
        WHERE word IS NOT NULL GROUP BY word HAVING occurrences >= 5)
    SELECT learned.*, known.weight AS current_weight FROM learned LEFT JOIN sentiment_lexicon known USING (word)"""
