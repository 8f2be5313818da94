"""DuckDB SQL equivalent of the stage listing query, run against the input tables."""

LIST_STAGE_FILES = """
SELECT file_path, stage_name, strlen(content) AS size_bytes,
       date_trunc('second', modified_at) AS modified_at,
       regexp_full_match(file_path, '.*csv.*') AS matches_pattern
FROM stage_files
"""
