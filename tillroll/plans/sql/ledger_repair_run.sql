-- uses: deduplicate_lines
FROM {repaired_lines over deduplicate_lines}
