-- uses: build_hourly_summary
SELECT * FROM build_hourly_summary WHERE month = '2025-01-01'
