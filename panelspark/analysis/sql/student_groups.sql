-- One row per student and dimension.
SELECT *, unnest(['total', 'regiao', 'uf', 'rede', 'label']) AS dimension,
       unnest([
           'all', coalesce(@region(id_uf), 'none'), id_uf::VARCHAR,
           @network(dependencia_administrativa), label_alfabetizado::VARCHAR
       ]) AS group_name
FROM students_gold
