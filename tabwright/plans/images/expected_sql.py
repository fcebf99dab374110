"""DuckDB reference queries that compute the exact expected image results."""

IMAGE_REQUESTS = """
WITH entries AS (
    SELECT line_id, split(line_text, ',') AS f,
           len(f) IN (2, 3) AND f[-2] <> '' AND f[-1] <> '' AS well_formed,
           if(well_formed, f[-2], NULL) AS uri, if(well_formed, f[-1], NULL) AS label
    FROM image_manifest WHERE line_text <> ''
)
SELECT line_id,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN file_bytes IS NULL THEN 'missing_file'
            ELSE 'ok' END AS status,
       uri, label, base64(file_bytes) AS content
FROM entries LEFT JOIN image_files USING (uri)
"""
