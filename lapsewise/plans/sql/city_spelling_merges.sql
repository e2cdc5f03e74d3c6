-- uses: export_cells
SELECT title_case(text) AS city, count(*) AS spellings, sum(size)::BIGINT AS row_count,
       first(text ORDER BY size DESC, text) AS commonest_spelling
FROM (SELECT text, count(*) AS size FROM export_cells WHERE ends_with(column_name, '_city') GROUP BY ALL)
GROUP BY city
HAVING count(*) > 1
