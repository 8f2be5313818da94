"""DuckDB reference queries over the input tables for the document jobs expressible in SQL."""

CURRENT_CHUNKS = """
SELECT DISTINCT * FROM terms_chunks QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY doc_id)
"""

CHUNKS_IN_READING_ORDER = f"""
SELECT doc_id, page_index, chunk_index,
       row_number() OVER (ORDER BY doc_id, page_index, chunk_index) AS corpus_position,
       (row_number() OVER (PARTITION BY doc_id ORDER BY page_index, chunk_index))::INT doc_position,
       chunk_text
FROM ({CURRENT_CHUNKS})
"""

SCAN_DOCUMENT_FILES = """
SELECT doc_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       starts_with(hex(content), '504B0304') AS starts_as_zip,
       count(*) OVER (PARTITION BY content) AS copies
FROM terms_files
"""
