WITH @checked_tick_messages
SELECT message_id AS tick_id, symbol, price, us, arrived_us FROM checked_tick_messages WHERE reason IS NULL
