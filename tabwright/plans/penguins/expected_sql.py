"""DuckDB reference queries that compute the exact expected penguin results."""

SPECIES_LABEL_INDEX = """
SELECT species, row_number() OVER (ORDER BY min(record_id))::INT - 1 AS label_index,
       min(record_id) AS first_record_id, count(*) AS row_count
FROM penguin_records WHERE species IS NOT NULL GROUP BY species
"""
