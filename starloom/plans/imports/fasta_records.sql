-- Every FASTA record as the list of its lines.
SELECT file_id, CAST(record_no AS INTEGER) AS record_no, string_split(record, chr(10)) AS lines
FROM (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT file_id, string_split(replace(content, chr(13), ''), '>')[2:] AS records
        FROM fasta_files
    )
)
