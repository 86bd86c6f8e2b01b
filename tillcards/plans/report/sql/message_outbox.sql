-- uses: messages, published_cards
SELECT DATE '2024-03-15' AS report_date, messages.*, kind IS NOT NULL AS has_card
FROM messages
LEFT JOIN published_cards USING (card_key)
