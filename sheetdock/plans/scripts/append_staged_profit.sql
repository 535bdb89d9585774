-- Append the staged rows of one database's feeds to the ledger, as loaded by the calling user.
INSERT INTO IDENTIFIER(:target)
SELECT staged.feed_id, account_no, product_line, fiscal_month, invoices, volume_mt,
       revenue, cost, is_export, country, :psid
FROM IDENTIFIER(:stage) AS staged
LEFT SEMI JOIN IDENTIFIER(:feeds) AS feeds
  ON feeds.feed_id = staged.feed_id AND feeds.db_prefix = :target_db_prefix;
