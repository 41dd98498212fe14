-- uses: fasta_records
SELECT
    file_id,
    record_no,
    split_part(lines[1], ' ', 1) AS accessid,
    CASE WHEN contains(lines[1], ' ') THEN substr(lines[1], length(accessid) + 2) END AS title,
    CASE WHEN len(lines) > 1 THEN list_aggregate(lines[2:], 'string_agg', '') END AS sequenza,
    length(sequenza) AS sequence_length
FROM fasta_records
