"""DuckDB reference SQL for the expected data quality results."""

from tabwright.plans.quality.queries import TRAINING_TABLES

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM {table}) - count(v) AS missing_count, count(v) AS present_count
    FROM (DESCRIBE {table})
    LEFT JOIN (
        SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT (v FOR name IN (COLUMNS(*)))
    ) ON name = column_name AND NOT (column_type = 'DOUBLE' AND v LIKE '%nan')
    GROUP BY column_name, column_type
    """ for table in TRAINING_TABLES)
