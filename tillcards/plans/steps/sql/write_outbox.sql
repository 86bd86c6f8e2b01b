-- uses: message_outbox
SELECT * EXCLUDE (has_card) FROM message_outbox WHERE has_card
