SELECT
    conv_id,
    message_no,
    turn,
    [
        {'role': 'system', 'text': 'You are a helpful assistant.'},
        {
            'role': 'assistant',
            'text': 'Hello! I''m your chatbot. Ask me anything, and I''ll do my best to help you.'
        }
    ] || list({'role': role, 'text': text}) OVER (PARTITION BY conv_id ORDER BY message_no)
        AS messages
FROM {{numbered_messages}}
QUALIFY role = 'user'
