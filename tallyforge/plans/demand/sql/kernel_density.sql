WITH readings AS (
    SELECT temperature AS t, humidity AS h FROM daily_demand WHERE temperature + humidity IS NOT NULL
), fit AS (
    SELECT min(t) AS t0, max(t) AS t1, min(h) AS h0, max(h) AS h1, var_samp(t) * count(*) ^ (-1 / 3) AS tt,
           var_samp(h) * count(*) ^ (-1 / 3) AS hh, covar_samp(t, h) * count(*) ^ (-1 / 3) AS th,
           var_samp(t) * count(*) ^ (-2 / 5) AS alone
    FROM readings
), grid AS (
    SELECT *, t0 + i * (t1 - t0) / 19 AS temperature, h0 + j * (h1 - h0) / 19 AS humidity, tt * hh - th * th AS det
    FROM fit, range(20) a(i), range(20) b(j)
), densities AS (
    SELECT i::INT AS i, j::INT AS j, temperature, humidity,
           avg(exp(-(hh * (t - temperature) ^ 2 - 2 * th * (t - temperature) * (h - humidity) + tt * (h - humidity) ^ 2)
                   / (2 * det)) / (2 * pi() * sqrt(det))) AS joint,
           avg(exp(-0.5 * (t - temperature) ^ 2 / alone) / sqrt(2 * pi() * alone)) AS marginal
    FROM grid, readings GROUP BY ALL
)
SELECT i, j, temperature, humidity, if(joint < 1e-12, 0, joint) AS density,
       if(marginal < 1e-12, 0, marginal) AS temperature_density
FROM densities
