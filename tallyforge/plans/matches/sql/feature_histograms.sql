WITH cells AS {{feature_values}}, bins AS (
    SELECT feature, count(*) AS total, min(value) - if(min(value) = max(value), 0.5, 0)::DOUBLE AS low,
           greatest(max(value) - min(value), 1) AS span, unnest(range(30))::INT AS bin
    FROM cells GROUP BY feature
)
SELECT b.feature, bin, low + span * bin / 30 AS bin_low, low + span * (bin + 1) / 30 AS bin_high, count(value) AS n,
       count(value) / (total * span / 30) AS density
FROM bins b LEFT JOIN cells c
  ON c.feature = b.feature AND (value - low) * 30 >= span * bin AND ((value - low) * 30 < span * (bin + 1) OR bin = 29)
GROUP BY b.feature, bin, low, span, total
