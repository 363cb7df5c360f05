-- uses: curate_order_lines
SELECT order_year, order_quarter, revenue_band,
       sum(if(order_dayofweek = 'Monday', sales, 0)) AS monday,
       sum(if(order_dayofweek = 'Tuesday', sales, 0)) AS tuesday,
       sum(if(order_dayofweek = 'Wednesday', sales, 0)) AS wednesday,
       sum(if(order_dayofweek = 'Thursday', sales, 0)) AS thursday,
       sum(if(order_dayofweek = 'Friday', sales, 0)) AS friday,
       sum(if(order_dayofweek = 'Saturday', sales, 0)) AS saturday,
       sum(if(order_dayofweek = 'Sunday', sales, 0)) AS sunday,
       sum(sales) AS total_sales
FROM curate_order_lines
GROUP BY ALL
