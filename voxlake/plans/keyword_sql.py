"""DuckDB SQL stating what the sample-token job returns, used to test it.

Runs over ``language_samples`` and ``stop_words`` registered as views. The
white-space class is the 29 characters the tokenizer splits at.
"""

# Tokens of every labelled sample longer than two characters, without the
# stop words of the sample's own language.
REMOVE_STOP_WORDS_SQL = r"""
WITH t AS (
  SELECT sample_id, lang,
         list_filter(regexp_split_to_array(lower(text), '[\s\p{Z}\x0b\x1c-\x1f\x85]+'),
                     lambda x: x <> '') AS toks
  FROM language_samples),
e AS (SELECT sample_id, lang, toks, unnest(range(len(toks))) AS i FROM t)
SELECT sample_id, lang, i::INTEGER AS token_pos, toks[i + 1] AS word
FROM e
WHERE length(toks[i + 1]) > 2
  AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = e.lang AND s.word = e.toks[e.i + 1])
"""
