WITH {{ decoded_messages }}
SELECT msg_offset, msg_time, payload, reason FROM messages WHERE reason IS NOT NULL
