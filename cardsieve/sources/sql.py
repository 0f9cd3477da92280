"""DuckDB SQL fragments for parsing the inputs, used by the tests to build expected results."""

from cardsieve.schema import CSV_NAMES, VALUE_COLUMNS

VALUE_COLUMNS_SQL = ", ".join(VALUE_COLUMNS)
ANY_NULL = "(" + " OR ".join(f"{name} IS NULL" for name in VALUE_COLUMNS) + ")"
ANY_NEGATIVE = "coalesce(time_s < 0 OR amount < 0, false)"
INVALID_LABEL = "coalesce(class_label NOT IN (0, 1), false)"

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM transaction_feed)"

_REQUIRED_COLUMNS = str(list(CSV_NAMES.values()))
_SPLIT_FIELDS_TEMPLATE = """[regexp_replace(trim(f, ' '), '^"(.*)"$', '\\1')
    FOR f IN regexp_extract_all(',' || {}, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)]"""
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

IS_MISSING = "coalesce(lower({}) IN ('', 'na', 'n/a', 'nan', 'null', 'none'), true)"

HEADERS = f"""(
    SELECT file_id, run_at, {_SPLIT_FIELDS_TEMPLATE.format("header_text")} AS header,
           coalesce(array_to_string([n FOR n IN {_REQUIRED_COLUMNS} IF n NOT IN header], ','), '')
               AS missing_columns
    FROM landing_files)"""

PARSED_LINES = f"""(
    SELECT *,
           length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1
               OR len(fields) > len(header)
               OR len([w FOR w, i IN wanted IF NOT {IS_MISSING.format("w")}
                       AND NOT coalesce(isfinite(numbers[i]), false)]) > 0 AS malformed,
           {", ".join(f"numbers[{i}] AS {name}" for i, name in enumerate(CSV_NAMES, start=1))}
    FROM (SELECT *, [CASE WHEN regexp_full_match(w, '{_NUMBER_PATTERN}') THEN try_cast(w AS DOUBLE) END
                     FOR w IN wanted] AS numbers
          FROM (SELECT *, [fields[list_position(header, n)] FOR n IN {_REQUIRED_COLUMNS}] AS wanted
                FROM (SELECT *, {_SPLIT_FIELDS_TEMPLATE.format("line_text")} AS fields
                      FROM landing_lines LEFT JOIN {HEADERS} USING (file_id)
                      WHERE trim(line_text, ' ') <> ''))))"""
