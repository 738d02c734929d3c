-- The area under the curve by the rank-sum formula, with tied scores sharing their mean rank.
SELECT period, count(*) AS examples, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (score >= 75) AS flagged, count(*) FILTER (score >= 75 AND label = 1)
           AS hits,
       hits / nullif(flagged, 0) AS "precision", hits / nullif(positives, 0) AS recall,
       (sum(label * mean_rank) - positives * (positives + 1) / 2)
           / nullif(positives * (examples - positives), 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY period ORDER BY score)
                + (count(*) OVER (PARTITION BY period, score) - 1) / 2 AS mean_rank
      FROM example WHERE period < '202610')
GROUP BY period
