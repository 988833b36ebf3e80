"""DuckDB SQL equivalents of the ``exports`` jobs."""

from turnout.functions.delimited import NULL_TOKENS
from turnout.operators.features import FEATURES
from turnout.plans.engagement_sql import row_features_sql

# Defines the CTEs ``export_files`` (one row per file) and ``export_records`` (one row per record in a usable file).
EXPORT_TABLES = rf"""
WITH layouts(dataset, required, optional) AS (VALUES
    ('teachers', ['IDProfessor', 'UF', 'Municipio'], ['DataCadastro', 'DataNascimento']),
    ('schools', ['IDEscola', 'IDProfessor', 'DataConclusaoCadastro'], []),
    ('students', ['IDAluno', 'IDProfessor', 'Serie', 'DataConclusaoCadastro'], [])
), filled_lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY origin, dataset, file_id ORDER BY line_no, line_id
    ) AS nth
    FROM export_lines WHERE NOT regexp_full_match(line_text, ' *')
), headers AS (
    SELECT origin, dataset, file_id, count(*) FILTER (nth > 1) AS n_records,
           string_split(replace(regexp_replace(
               coalesce(max(line_text) FILTER (nth = 1), ''), '^\x{{FEFF}}', ''
           ), '"', ''), ';') AS header
    FROM (SELECT DISTINCT origin, dataset, file_id FROM export_lines)
    LEFT JOIN filled_lines USING (origin, dataset, file_id) GROUP BY ALL
), export_files AS (
    SELECT headers.*, required,
           [wanted FOR wanted IN required IF NOT list_contains(header, wanted)] AS lacks_required,
           [wanted FOR wanted IN optional IF NOT list_contains(header, wanted)] AS lacks_optional,
           list_has_all(header, required) AS usable
    FROM headers JOIN layouts USING (dataset)
), split_lines AS (
    SELECT filled_lines.*, header, required,
           regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') AS well_quoted,
           [
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1)
           ] AS texts
    FROM filled_lines JOIN export_files USING (origin, dataset, file_id) WHERE usable AND nth > 1
), valued_lines AS (
    SELECT *, [if(list_contains({list(NULL_TOKENS)}, t), NULL, t) FOR t IN texts] AS fields
    FROM split_lines
), export_records AS (
    SELECT *,
           CASE WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN len(fields) > len(header) THEN 'extra_fields'
                WHEN list_bool_or([
                    id IS NOT NULL
                    AND (NOT regexp_full_match(id, '-?[0-9]+') OR try_cast(id AS BIGINT) IS NULL)
                    FOR id IN [fields[list_position(header, r)] FOR r IN required IF r LIKE 'ID%']
                ]) THEN 'bad_id' END AS reason,
           try_cast(fields[list_position(header, 'IDProfessor')] AS BIGINT) AS teacher_id
    FROM valued_lines
)
"""

HEADER_CHECK = f"""
{EXPORT_TABLES}
SELECT origin, dataset, file_id,
       coalesce(array_to_string(lacks_required, ','), '') AS missing_required,
       coalesce(array_to_string(lacks_optional, ','), '') AS missing_optional, usable, n_records
FROM export_files
"""

REJECTS = f"""
{EXPORT_TABLES}
SELECT line_id, origin, dataset, file_id, line_no, line_text, reason
FROM export_records WHERE reason IS NOT NULL
"""

TEACHER_RECORDS = f"""
{EXPORT_TABLES}
SELECT line_id, origin, teacher_id, fields[list_position(header, 'UF')] AS state,
       fields[list_position(header, 'Municipio')] AS city,
       fields[list_position(header, 'DataCadastro')] AS registered_raw,
       fields[list_position(header, 'DataNascimento')] AS birth_raw
FROM export_records WHERE reason IS NULL AND dataset = 'teachers'
"""

REGISTRATION_RECORDS = f"""
{EXPORT_TABLES}
SELECT line_id, origin, dataset,
       try_cast(fields[list_position(header, if(dataset = 'schools', 'IDEscola', 'IDAluno'))]
                AS BIGINT) AS registered_id,
       teacher_id, if(dataset = 'students', fields[list_position(header, 'Serie')], NULL) AS grade,
       fields[list_position(header, 'DataConclusaoCadastro')] AS completed_raw
FROM export_records WHERE reason IS NULL AND dataset <> 'teachers'
"""

COLUMN_TYPES = rf"""
{EXPORT_TABLES}, cells AS (
    SELECT origin, dataset, column_name, fields[list_position(header, column_name)] AS cell
    FROM (
        SELECT origin, dataset, file_id, unnest(list_distinct(header)) AS column_name
        FROM export_files WHERE usable
    ) LEFT JOIN (SELECT * FROM export_records WHERE reason IS NULL) USING (origin, dataset, file_id)
)
SELECT origin, dataset, column_name, count(cell) AS n_filled,
       coalesce(max(length(cell)), 0)::INTEGER AS max_length,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY ALL
"""

FEATURE_COVERAGE = f"""
WITH origins AS (
    SELECT origin, count(*) AS n_rows, count(registered_at) AS n_dated, count(born_at) AS n_aged
    FROM ({row_features_sql(f"({TEACHER_RECORDS})")}) GROUP BY origin
), candidates AS (
    SELECT *, unnest({list(FEATURES)}) AS feature, unnest(range(1, 13))::INTEGER AS feature_order
    FROM origins
)
SELECT origin, feature, feature_order, n_rows,
       CASE WHEN feature = 'age' THEN n_aged WHEN feature_order > 7 THEN n_dated
            ELSE n_rows END AS n_filled,
       2 * n_filled > n_rows AS kept
FROM candidates
"""
