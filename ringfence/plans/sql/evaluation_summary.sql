WITH r AS (
  SELECT probability AS p, is_fraud AS y, scored_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AS early
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE probability IS NOT NULL AND is_fraud IS NOT NULL
), g AS (
  SELECT 0.05::DOUBLE + i::DOUBLE * ((0.05::DOUBLE + 0.01::DOUBLE) - 0.05::DOUBLE) AS t FROM range(90) AS s(i)
), f AS (
  SELECT g.t,
         count(*) FILTER (WHERE r.p >= g.t AND r.y = 1) AS tp,
         count(*) FILTER (WHERE r.p >= g.t AND r.y = 0) AS fp,
         count(*) FILTER (WHERE r.p < g.t AND r.y = 1) AS fn
  FROM g LEFT JOIN (SELECT * FROM r WHERE early) r ON TRUE GROUP BY g.t
), best AS (
  SELECT CASE WHEN f1 > 0 THEN t ELSE 0.5 END AS thr FROM (
    SELECT t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
    FROM f ORDER BY f1 DESC, t ASC LIMIT 1)
), e AS (SELECT * FROM r WHERE NOT early),
c AS (
  SELECT (count(*) FILTER (WHERE p >= thr AND y = 1))::DOUBLE AS tp,
         (count(*) FILTER (WHERE p >= thr AND y = 0))::DOUBLE AS fp,
         (count(*) FILTER (WHERE p < thr AND y = 1))::DOUBLE AS fn,
         (count(*) FILTER (WHERE p < thr AND y = 0))::DOUBLE AS tn,
         any_value(thr) AS thr
  FROM e, best
), s AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM e GROUP BY p
), cu AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(pos) OVER (ORDER BY p DESC) AS cum_pos, sum(pos + neg) OVER (ORDER BY p DESC) AS cum_n
  FROM s
), a AS (
  SELECT sum(pos) AS P, sum(neg) AS N, sum(pos * (neg_below + neg / 2.0)) AS auc_s,
         sum(pos * cum_pos::DOUBLE / cum_n) AS ap_s FROM cu
), l AS (
  SELECT avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, pow(2, -52)), 1 - pow(2, -52)))
                  ELSE -ln(1 - least(greatest(p, pow(2, -52)), 1 - pow(2, -52))) END) AS ll FROM e
)
SELECT (SELECT thr FROM best) AS threshold,
       round(CASE WHEN a.P = 0 OR a.N = 0 THEN NULL ELSE a.auc_s::DOUBLE / (a.P::DOUBLE * a.N::DOUBLE) END, 4) AS auc_roc,
       round(CASE WHEN a.P = 0 THEN NULL ELSE a.ap_s / a.P END, 4) AS auc_pr,
       round(l.ll, 4) AS log_loss,
       round(coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0), 4) AS accuracy,
       round(coalesce(tp / nullif(tp + fp, 0), 0), 4) AS precision,
       round(coalesce(tp / nullif(tp + fn, 0), 0), 4) AS recall,
       round(coalesce(tn / nullif(tn + fp, 0), 0), 4) AS specificity,
       round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1_score,
       round(coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0), 4) AS mcc,
       {'tp': tp::BIGINT, 'fp': fp::BIGINT, 'fn': fn::BIGINT, 'tn': tn::BIGINT} AS confusion_matrix,
       (tp + fp + fn + tn)::BIGINT AS total_samples, (tp + fn)::BIGINT AS fraud_samples,
       (fp + tn)::BIGINT AS legit_samples
FROM c, a, l
