-- uses: published_cards, recipient_directory
SELECT DATE '2024-03-15' AS report_date, card_key, cards.kind, store, amount, phone,
       CASE WHEN cards.kind IS NULL THEN 'no_card'
            WHEN phone IS NULL THEN 'no_recipient'
            ELSE 'queued'
       END AS status
FROM published_cards AS cards
FULL JOIN recipient_directory USING (card_key)
