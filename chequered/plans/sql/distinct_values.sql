-- Distinct driver nationalities, NULL included.
SELECT DISTINCT CAST(nationality AS VARCHAR) AS value FROM drivers
