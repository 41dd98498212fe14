-- uses: fasta_records
SELECT file_id, record_no, split_part(lines[1], ' ', 1) AS accessid, lines[2] AS sequenza
FROM fasta_records
