SELECT message_id, (row_number() OVER (ORDER BY received_at DESC, message_id))::INT AS place,
    received_at, coalesce(len(attachments), 0)::INT AS attachment_count
FROM mail_messages QUALIFY place <= 50
