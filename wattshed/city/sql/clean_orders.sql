-- uses: screened_orders
select * from screened_orders where quality_reason is null
