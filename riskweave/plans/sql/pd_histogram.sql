-- uses: score_borrowers
SELECT risk_level, bin_no, (bin_no - 1) / 40 AS bin_start, count(*) AS total_clients
FROM (SELECT risk_level, least(floor(40 * pd::DECIMAL(5, 4)) + 1, 40)::INTEGER AS bin_no FROM score_borrowers)
GROUP BY risk_level, bin_no
