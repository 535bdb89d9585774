-- A caller's script of several statements. It can be run again: each one replaces its table.

-- The margins that the existing target shows.
INSERT OVERWRITE ${var:database}.booked_margin
SELECT facts.feed_id, trunc(fiscal_month, 'month'), count(*), sum(revenue), sum(cost)
FROM IDENTIFIER(:facts) AS facts
LEFT SEMI JOIN IDENTIFIER(:feeds) AS feeds
  ON feeds.feed_id = facts.feed_id AND feeds.db_prefix = '${var:target_db_prefix}'
WHERE fiscal_month IS NOT NULL
GROUP BY ALL;

-- The margins that the staged rows state.
INSERT OVERWRITE ${var:database}.staged_margin
SELECT staged.feed_id, trunc(fiscal_month, 'month'), count(*), sum(revenue), sum(cost)
FROM IDENTIFIER(:stage) AS staged
LEFT SEMI JOIN IDENTIFIER(:feeds) AS feeds
  ON feeds.feed_id = staged.feed_id AND feeds.db_prefix = '${var:target_db_prefix}'
WHERE fiscal_month IS NOT NULL
GROUP BY ALL;

-- A staged month replaces the booked one; other months stay.
INSERT OVERWRITE ${var:database}.monthly_margin
SELECT feed_id, month_start, n_rows, revenue, cost, revenue - cost, 'staged', :psid
FROM ${var:database}.staged_margin
UNION ALL
SELECT feed_id, month_start, n_rows, revenue, cost, revenue - cost, 'booked', :psid
FROM ${var:database}.booked_margin
LEFT ANTI JOIN ${var:database}.staged_margin USING (feed_id, month_start);
