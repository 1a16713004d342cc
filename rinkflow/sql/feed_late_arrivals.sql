-- Messages received more than ten minutes after sending, once per msg_id.
SELECT DISTINCT msg_id, game_id, seq, sent_at,
  (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds
FROM play_feed WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 600
