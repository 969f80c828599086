"""Identity resolution between browser clients and partner installations, using decrypted partner ids."""
