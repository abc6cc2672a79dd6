-- uses: rfm_segments
FROM rfm_segments
