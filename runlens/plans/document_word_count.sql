-- Words of every document text split on space, tab, newline, carriage return and form feed.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
