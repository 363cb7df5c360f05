-- uses: stream_curate_frozen_fences
SELECT date_trunc('month', order_date)::DATE AS month_start, region, category,
       count(*) AS line_count, count(*) FILTER (is_loss) AS loss_lines,
       sum(sales) AS sales, sum(profit) AS profit
FROM stream_curate_frozen_fences
GROUP BY ALL
