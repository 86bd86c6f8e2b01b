-- uses: due_cards, published_cards, recipient_directory
SELECT due.*, phone,
       CASE WHEN card.kind <> due.kind OR card.store <> due.store THEN 'overwritten'
            WHEN entry.kind IS NULL THEN 'no_recipient'
            WHEN entry.kind <> due.kind THEN 'wrong_recipient'
            WHEN phone = '2025550199' THEN 'fallback_phone'
       END AS reason
FROM due_cards AS due
JOIN published_cards AS card USING (card_key)
LEFT JOIN recipient_directory AS entry USING (card_key)
WHERE reason IS NOT NULL
