WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'a and are as at be by for from have in is it not of on that the this to was with '
        || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
        || 'au dans de du en est et la le les par pas pour que qui sur un une '
        || 'al con del el las lo los no para por se su una y', ' ')) AS listed (word)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated FROM judged
), counted AS (
    SELECT
        doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (repeated) AS n_repeat_words,
        count(word) FILTER (word IN (SELECT word FROM stop_words)) AS n_stop_words
    FROM split LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
), tested AS (
    SELECT *, len(lines) - len(list_distinct(lines)) AS n_dup_lines, concat_ws(
        ',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN 20 * n_stop_words < n_words THEN 'stop_word_share' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_word_share' END,
        CASE WHEN 10 * n_dup_lines > 4 * len(lines) THEN 'duplicate_line_share' END,
        CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣▪◦]')]) > 9 * len(lines)
            THEN 'bullet_line_share' END,
        CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) > 3 * len(lines)
            THEN 'ellipsis_line_share' END
    ) AS failed_rules
    FROM split JOIN counted USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept,
    failed_rules
FROM tested
