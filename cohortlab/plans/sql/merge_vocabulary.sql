-- merge_vocabulary: distinct stripped, lower-cased template lines, comment lines (';') left out.
WITH lines AS (
  SELECT unnest(string_split_regex(text, '\r\n|\r|\n')) AS line FROM feedback_templates
)
SELECT DISTINCT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS word
FROM lines WHERE NOT starts_with(line, ';')
