-- uses: messages
SELECT card_key, payload FROM messages
