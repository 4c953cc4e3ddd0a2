SELECT DISTINCT * FROM $tick_publisher WHERE session_date = DATE '2018-10-31'
